SELECT * FROM validated_objects SEMI JOIN project_samples USING (project_id, sample_id)

SELECT
    objid,
    hu[1] AS moments_hu_0,
    hu[2] AS moments_hu_1,
    hu[3] AS moments_hu_2,
    hu[4] AS moments_hu_3,
    hu[5] AS moments_hu_4,
    hu[6] AS moments_hu_5,
    hu[7] AS moments_hu_6
FROM particle_moments
WHERE NOT weighted

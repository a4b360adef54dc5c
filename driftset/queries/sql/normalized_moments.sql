SELECT
    objid,
    n[1] AS moments_normalized_0_0,
    n[2] AS moments_normalized_0_1,
    n[3] AS moments_normalized_0_2,
    n[4] AS moments_normalized_0_3,
    n[5] AS moments_normalized_1_0,
    n[6] AS moments_normalized_1_1,
    n[7] AS moments_normalized_1_2,
    n[8] AS moments_normalized_1_3,
    n[9] AS moments_normalized_2_0,
    n[10] AS moments_normalized_2_1,
    n[11] AS moments_normalized_2_2,
    n[12] AS moments_normalized_2_3,
    n[13] AS moments_normalized_3_0,
    n[14] AS moments_normalized_3_1,
    n[15] AS moments_normalized_3_2,
    n[16] AS moments_normalized_3_3
FROM particle_moments
WHERE NOT weighted

SELECT
    objid,
    n[1] AS weighted_moments_normalized_0_0,
    n[2] AS weighted_moments_normalized_0_1,
    n[3] AS weighted_moments_normalized_0_2,
    n[4] AS weighted_moments_normalized_0_3,
    n[5] AS weighted_moments_normalized_1_0,
    n[6] AS weighted_moments_normalized_1_1,
    n[7] AS weighted_moments_normalized_1_2,
    n[8] AS weighted_moments_normalized_1_3,
    n[9] AS weighted_moments_normalized_2_0,
    n[10] AS weighted_moments_normalized_2_1,
    n[11] AS weighted_moments_normalized_2_2,
    n[12] AS weighted_moments_normalized_2_3,
    n[13] AS weighted_moments_normalized_3_0,
    n[14] AS weighted_moments_normalized_3_1,
    n[15] AS weighted_moments_normalized_3_2,
    n[16] AS weighted_moments_normalized_3_3,
    hu[1] AS weighted_moments_hu_0,
    hu[2] AS weighted_moments_hu_1,
    hu[3] AS weighted_moments_hu_2,
    hu[4] AS weighted_moments_hu_3,
    hu[5] AS weighted_moments_hu_4,
    hu[6] AS weighted_moments_hu_5,
    hu[7] AS weighted_moments_hu_6
FROM particle_moments
WHERE weighted

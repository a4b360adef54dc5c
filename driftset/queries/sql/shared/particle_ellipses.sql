SELECT
    objid,
    a AS inertia_tensor_0_0,
    b AS inertia_tensor_0_1,
    b AS inertia_tensor_1_0,
    d AS inertia_tensor_1_1,
    (a + d + sqrt((a - d) ^ 2 + 4 * b ^ 2)) / 2 AS inertia_tensor_eigvals_0,
    greatest(a + d - inertia_tensor_eigvals_0, 0) AS inertia_tensor_eigvals_1,
    4 * sqrt(inertia_tensor_eigvals_0) AS major_axis_length,
    4 * sqrt(inertia_tensor_eigvals_1) AS minor_axis_length,
    CASE
        WHEN inertia_tensor_eigvals_0 = 0 THEN 0
        ELSE sqrt(greatest(1 - inertia_tensor_eigvals_1 / inertia_tensor_eigvals_0, 0))
    END AS eccentricity
FROM (
    SELECT objid, var_pop(c) AS a, -covar_pop(r, c) AS b, var_pop(r) AS d
    FROM particle_pixels
    GROUP BY objid
)

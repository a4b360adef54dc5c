-- Normalized moments n (at 4 * p + q + 1) and Hu's invariants, plain and weighted by darkness.
WITH weighed AS (
    SELECT objid, r, c, unnest([false, true]) AS weighted, unnest([1, w])::DOUBLE AS mass
    FROM particle_pixels
),
centred AS (
    SELECT
        *,
        r - sum(mass * r) OVER particle / sum(mass) OVER particle AS dr,
        c - sum(mass * c) OVER particle / sum(mass) OVER particle AS dc
    FROM weighed
    WINDOW particle AS (PARTITION BY objid, weighted)
),
normalized AS (
    SELECT
        objid,
        weighted,
        k,
        CASE WHEN k // 4 + k % 4 >= 2 THEN
            sum(mass * dr ^ (k // 4) * dc ^ (k % 4)) / sum(mass) ^ (1 + (k // 4 + k % 4) / 2)
        END AS value
    FROM (SELECT *, unnest(range(16)) AS k FROM centred)
    GROUP BY objid, weighted, k
),
terms AS (
    SELECT
        *,
        n[13] + n[7] AS a,
        n[10] + n[4] AS b,
        n[13] - 3 * n[7] AS u,
        3 * n[10] - n[4] AS v,
        n[9] - n[3] AS d
    FROM (SELECT objid, weighted, list(value ORDER BY k) AS n FROM normalized GROUP BY ALL)
)
SELECT
    objid,
    weighted,
    n,
    [
        n[9] + n[3],
        d ^ 2 + 4 * n[6] ^ 2,
        u ^ 2 + v ^ 2,
        a ^ 2 + b ^ 2,
        u * a * (a ^ 2 - 3 * b ^ 2) + v * b * (3 * a ^ 2 - b ^ 2),
        d * (a ^ 2 - b ^ 2) + 4 * n[6] * a * b,
        v * a * (a ^ 2 - 3 * b ^ 2) - u * b * (3 * a ^ 2 - b ^ 2)
    ] AS hu
FROM terms

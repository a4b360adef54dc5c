SELECT
    level, taxon, n, n - 2 * held AS n_train, held AS n_val, held AS n_test, n < 7 AS train_only
FROM (
    SELECT level, taxon, count(*) AS n, floor(count(*) * 0.15::DOUBLE)::BIGINT AS held
    FROM classed_objects
    GROUP BY level, taxon
)

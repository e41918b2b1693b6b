WITH sound AS (
    SELECT grid_id, label, flatten(grid) AS flat
    FROM image_grids
    WHERE len(grid) = 28
      AND len(list_filter(grid, lambda line: len(line) = 28)) = 28
      AND len(list_filter(flatten(grid), lambda x: abs(x) < 2147483648)) = 784
),
cells AS (
    SELECT grid_id, label, place,
           ((trunc(x)::BIGINT % 256 + 256) % 256)::DOUBLE AS pixel,
           (pixel / 255 - 0.1307::DOUBLE) / 0.3081::DOUBLE AS feature
    FROM (SELECT grid_id, label, unnest(flat) AS x, unnest(range(784)) AS place FROM sound)
)
SELECT grid_id, 'identity' AS chain_name, list(pixel ORDER BY place) AS features, label
FROM cells GROUP BY grid_id, label
UNION ALL
SELECT grid_id, 'standard', list(feature ORDER BY place), label
FROM cells GROUP BY grid_id, label
UNION ALL
SELECT grid_id, 'custom', list(feature ORDER BY place % 28, place DESC), label
FROM cells GROUP BY grid_id, label

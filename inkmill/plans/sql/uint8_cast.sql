WITH cast_grids AS (
    SELECT grid_id, grid,
           list_transform(grid, lambda line: list_transform(line, lambda x:
               CASE WHEN abs(x) < 2147483648 THEN ((trunc(x)::BIGINT % 256 + 256) % 256)::INT END
           )) AS byte_grid
    FROM image_grids
)
SELECT grid_id, byte_grid,
       coalesce(len(list_filter(
           list_zip(flatten(grid), flatten(byte_grid)), lambda pair: pair[1] != pair[2]
       )), 0)::INT AS n_changed,
       coalesce(len(list_filter(flatten(byte_grid), lambda b: b IS NULL)), 0)::INT AS n_invalid
FROM cast_grids

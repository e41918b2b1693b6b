SELECT grid_id,
       coalesce(len(grid) = 28 AND len(list_filter(grid, lambda line: len(line) = 28)) = 28, false)
           AS shape_ok,
       CASE WHEN shape_ok THEN flatten(grid) END AS pixels,
       label
FROM image_grids

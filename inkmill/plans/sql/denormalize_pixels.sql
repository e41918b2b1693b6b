WITH scaled AS (
    SELECT row_id,
           list_transform(image, lambda x: (x * 0.3081::DOUBLE + 0.1307::DOUBLE) * 255) AS exact,
           list_transform(exact, lambda x: trunc(x)::INT) AS pixels
    FROM sound_rows
)
SELECT row_id,
       list_transform(range(28), lambda r: pixels[28 * r + 1:28 * r + 28]) AS grid,
       len(list_filter(exact, lambda x: floor(x + 0.5) > trunc(x)))::INT AS n_below_rounded
FROM scaled

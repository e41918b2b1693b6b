WITH shards AS (
    SELECT split, ordinal // 1000 AS shard_no, count(*) AS n_items,
           string_agg(
               array_to_string(list_transform(bytes, lambda b: printf('%02x', b)), ''), ''
               ORDER BY ordinal
           ) AS images,
           string_agg(printf('%02x', (label % 256 + 256) % 256), '' ORDER BY ordinal) AS labels
    FROM numbered_samples
    GROUP BY ALL
),
files AS (
    SELECT split, shard_no, n_items, '-images-idx3-ubyte.gz' AS suffix,
           unhex(printf('%08x%08x%08x%08x', 2051, n_items, 28, 28) || images) AS content
    FROM shards
    UNION ALL
    SELECT split, shard_no, n_items, '-labels-idx1-ubyte.gz',
           unhex(printf('%08x%08x', 2049, n_items) || labels)
    FROM shards
)
SELECT split, shard_no, replace(split, 'test', 't10k') || suffix AS file_name, n_items,
       octet_length(content) AS raw_bytes, sha256(content) AS raw_sha256
FROM files

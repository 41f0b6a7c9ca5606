-- TF-IDF postings: tokens of two or more letters, digits or underscores, and adjacent pairs.
WITH toks AS (
  SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}') AS t FROM documents
  WHERE text IS NOT NULL),
terms AS (
  SELECT doc_id, unnest(t) AS term FROM toks
  UNION ALL
  SELECT doc_id, unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) FROM toks
  WHERE len(t) > 1),
tf AS (SELECT doc_id, term, count(*) AS tf FROM terms GROUP BY 1, 2),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY 1),
n AS (SELECT count(*) AS n FROM documents),
w AS (SELECT tf.doc_id, tf.term, tf.tf, df.df,
             tf.tf * (ln((1 + (SELECT n FROM n)) / (1 + df.df)) + 1) AS w
      FROM tf JOIN df USING (term))
SELECT doc_id, term, CAST(tf AS BIGINT) AS tf, CAST(df AS BIGINT) AS df,
       w / sqrt(sum(w * w) OVER (PARTITION BY doc_id)) AS weight
FROM w

WITH scored AS (
    SELECT *, median(if(split = 'train', content_length, NULL)) OVER () AS median_length
    FROM ($scored_examples)
), judged AS (
    SELECT *, unnest([
        ['month', strftime(created_at, '%Y-%m')],
        ['length', if(content_length > median_length, 'long', 'short')],
        ['history', if(prior_engagement = 0, 'none', 'some')]]) AS grp
    FROM scored WHERE split = 'test'
)
SELECT grp[1] AS dimension, grp[2] AS segment, tp, fp, fn, tn, accuracy, precision, recall
FROM ($classification_metrics)

-- The reactions and those that the enclosing statement's lines add, with their first day.
SELECT post_id, kind, ts, '' AS since FROM ($reactions)
UNION ALL
SELECT post_id, record_type, ts, feed_day FROM lines WHERE adds_reaction

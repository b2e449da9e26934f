WITH anchors AS (FROM ${schedule_anchors} WHERE phase = 'train')
SELECT * EXCLUDE (phase) FROM ${examples}

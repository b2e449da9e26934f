WITH anchors AS (FROM ${schedule_anchors} WHERE phase = 'predict')
SELECT * EXCLUDE (phase, label_units) FROM ${examples}

"""DuckDB SQL for scoring a run against the defect labels."""

from ledgermatch.queries.runs_sql import DETECTIONS_CTE

SAVED_RESULTS = f"""{DETECTIONS_CTE}
SELECT 'manifest' AS artifact, txn_id, defect_class FROM defect_manifest
UNION ALL SELECT 'matches', txn_id, detected_class FROM matches
UNION ALL SELECT 'exceptions', txn_id, detected_class FROM exceptions
"""

VERIFICATION_DETAILS = f"""{DETECTIONS_CTE}
SELECT txn_id, defect_class,
    CASE WHEN l.defect_class IS NULL THEN 'FALSE_POSITIVE'
        WHEN d.defect_class IS NULL THEN 'MISSED' ELSE 'TRUE_POSITIVE' END AS verdict
FROM labelled l FULL JOIN detected d USING (txn_id, defect_class)
"""

DETECTION_SETS = f"""
SELECT txn_id, defect_class, verdict != 'FALSE_POSITIVE' AS is_labelled,
    verdict != 'MISSED' AS is_detected
FROM ({VERIFICATION_DETAILS})
"""

CLASSES_SEEN = f"""{DETECTIONS_CTE}
SELECT defect_class FROM labelled UNION SELECT defect_class FROM detected
"""

TRUE_POSITIVES = (
    f"{DETECTIONS_CTE} FROM detected SEMI JOIN labelled USING (txn_id, defect_class)"
)

FALSE_POSITIVES = (
    f"{DETECTIONS_CTE} FROM detected ANTI JOIN labelled USING (txn_id, defect_class)"
)

VERIFICATION_REPORT = f"""
WITH scores AS (
    SELECT defect_class,
        count(*) FILTER (verdict IN ('TRUE_POSITIVE', 'MISSED')) AS expected,
        count(*) FILTER (verdict LIKE '%POSITIVE') AS actual,
        count(*) FILTER (verdict = 'TRUE_POSITIVE') AS true_positives,
        count(*) FILTER (verdict = 'FALSE_POSITIVE') AS false_positives
    FROM ({VERIFICATION_DETAILS}) GROUP BY ALL)
SELECT *, if(expected = 0, 1, true_positives / expected) AS recall,
    true_positives / greatest(actual, 1) AS precision,
    (sum(false_positives) OVER ())::BIGINT AS total_false_positives,
    bool_and(false_positives = 0 AND true_positives = expected) OVER () AS passes
FROM scores
"""

CLASS_SCORES = (
    f"SELECT * EXCLUDE (total_false_positives, passes) FROM ({VERIFICATION_REPORT})"
)

CONFUSION_COUNTS = f"SELECT * EXCLUDE (recall, precision) FROM ({CLASS_SCORES})"

QUALITY_GATE = f"""
SELECT coalesce(max(total_false_positives), 0) AS total_false_positives,
    coalesce(bool_and(passes), true) AS passes
FROM ({VERIFICATION_REPORT})
"""

DETECTION_CONFUSION = f"""{DETECTIONS_CTE},
combined AS (
    SELECT txn_id, coalesce(l.defect_class, 'NONE') AS labelled_class,
        coalesce(d.defect_class, 'NONE') AS detected_class
    FROM labelled l FULL JOIN detected d USING (txn_id) WHERE txn_id NOTNULL),
sizes AS (SELECT labelled_class, count(DISTINCT txn_id) AS payments FROM combined GROUP BY ALL)
SELECT labelled_class, detected_class, count(*) AS transactions,
    count(*) / min(payments) AS share_of_label
FROM combined JOIN sizes USING (labelled_class) GROUP BY ALL
"""

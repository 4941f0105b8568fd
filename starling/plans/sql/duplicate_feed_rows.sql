SELECT 'enrolments' AS feed, count(*) AS rows, count(DISTINCT enrolment_id) AS distinct_ids,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM enrolments)) AS exact_repeats,
    (SELECT count(*) FROM (SELECT enrolment_id FROM (SELECT DISTINCT * FROM enrolments) GROUP BY enrolment_id HAVING count(*) > 1)) AS changed_ids
FROM enrolments
UNION ALL
SELECT 'reviews' AS feed, count(*) AS rows, count(DISTINCT review_id) AS distinct_ids,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)) AS exact_repeats,
    (SELECT count(*) FROM (SELECT review_id FROM (SELECT DISTINCT * FROM reviews) GROUP BY review_id HAVING count(*) > 1)) AS changed_ids
FROM reviews
UNION ALL
SELECT 'ledger' AS feed, count(*) AS rows, count(DISTINCT posting_id) AS distinct_ids,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ledger)) AS exact_repeats,
    (SELECT count(*) FROM (SELECT posting_id FROM (SELECT DISTINCT * FROM ledger) GROUP BY posting_id HAVING count(*) > 1)) AS changed_ids
FROM ledger

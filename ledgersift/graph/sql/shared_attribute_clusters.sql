WITH RECURSIVE link AS (
    SELECT customer_a AS src, customer_b AS dst FROM shared_attribute_edges
    UNION SELECT customer_b, customer_a FROM shared_attribute_edges
), reach AS (
    SELECT src, src AS dst FROM link
    UNION
    SELECT r.src, l.dst FROM reach r JOIN link l ON l.src = r.dst
)
SELECT src AS customer_id, min(dst) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY src

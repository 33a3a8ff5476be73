WITH RECURSIVE edges AS (
    SELECT DISTINCT 'a:' || left_id AS s, 'b:' || right_id AS d FROM matched_pairs WHERE right_id IS NOT NULL
), und AS (
    SELECT s, d FROM edges UNION SELECT d, s FROM edges
), reach(node, label) AS (
    SELECT DISTINCT s, s FROM und
    UNION
    SELECT u.d, r.label FROM reach r JOIN und u ON u.s = r.node WHERE r.label < u.d
), clusters AS (
    SELECT node, min(label) AS cluster_id FROM reach GROUP BY node
)
SELECT node, cluster_id FROM clusters

-- Direct referrals, reachable users and the deepest shortest path per referrer (cycles allowed).
WITH RECURSIVE edges AS (
    SELECT DISTINCT godfather_id AS src, applicant_id AS dst FROM referral_participants
    WHERE godfather_id IS NOT NULL AND applicant_id IS NOT NULL AND godfather_id <> applicant_id
),
walk(root, node, dist) AS (
    SELECT src, dst, 1 FROM edges
    UNION
    SELECT w.root, e.dst, w.dist + 1
    FROM walk w JOIN edges e ON e.src = w.node
    WHERE e.dst <> w.root AND w.dist < (SELECT count(*) FROM edges)
),
shortest AS (SELECT root, node, min(dist) AS dist FROM walk GROUP BY root, node)
SELECT s.root AS godfather_id,
       (SELECT count(*) FROM edges e WHERE e.src = s.root) AS direct,
       count(*) AS descendants, CAST(max(s.dist) AS INTEGER) AS depth
FROM shortest s GROUP BY s.root

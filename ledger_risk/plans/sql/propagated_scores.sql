-- Each pass halves the error, so after 50 it is below 1e-12.
WITH RECURSIVE links AS MATERIALIZED {partners},
scores AS MATERIALIZED {credit_scores},
bases AS MATERIALIZED (
    SELECT wallet, credit_score,
           coalesce(credit_score, (SELECT avg(credit_score) FROM scores), 0) AS base
    FROM (SELECT DISTINCT wallet FROM links) LEFT JOIN scores USING (wallet)
), passes(partner, pass, blended_score) AS (
    SELECT wallet, 0, base FROM bases
    UNION ALL
    SELECT wallet, pass + 1, (base + avg(blended_score)) / 2
    FROM passes JOIN links USING (partner) JOIN bases USING (wallet)
    WHERE pass < 50
    GROUP BY wallet, pass, base
)
SELECT wallet, credit_score, blended_score FROM bases JOIN passes ON partner = wallet AND pass = 50

-- Every configuration row carrying its region's newest stamp.
SELECT c.region_id, c.required_do_num, c.week_num_limit, c.amount_granted_godfather, c.amount_granted_applicant,
       c.currency, c.currency_factor, c.tax_code, c.created_at
FROM referral_region_config c
JOIN (SELECT region_id, max(created_at) AS newest FROM referral_region_config
      WHERE created_at IS NOT NULL GROUP BY region_id) n
  ON c.region_id = n.region_id AND c.created_at = n.newest

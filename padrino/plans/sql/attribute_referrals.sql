-- First drop-off of each driver with applicant identity and every valid referrer.
SELECT DISTINCT
    d.id_driver AS applicant_id,
    lower(trim(au.ds_email, ' ')) AS applicant_email,
    d.ds_name || ' ' || d.ds_surname AS applicant_fullname,
    j.id_journey AS first_do_journey_id,
    m.tm_start_local_at AS first_do_local_dttm,
    j.dt_start_local_at AS first_do_local_date,
    r.id_region AS first_do_region_id,
    r.ds_time_zone AS timezone,
    a.id_agency AS first_do_agency_id,
    lower(trim(ad.ds_driver_invitation_code, ' ')) AS applicant_code,
    gu.id_user AS godfather_id,
    gu.ds_name || ' ' || gu.ds_surname AS godfather_fullname
FROM ops_fac_journey_min_do_driver m
JOIN ops_fac_journey j ON j.sk_journey = m.sk_journey
JOIN ops_dim_agency a ON a.sk_agency = j.fk_agency_id
JOIN ops_dim_region r ON r.sk_region = j.fk_region_id
JOIN ops_dim_driver d ON d.sk_driver = m.fk_driver_id
JOIN ops_dim_user au ON au.id_user = d.id_driver
JOIN lgt_fac_applicantdetail ad ON ad.sk_applicantdetail = d.fk_applicant_id
JOIN ops_dim_user gu ON lower(trim(gu.ds_email, ' ')) = lower(trim(ad.ds_driver_invitation_code, ' '))
WHERE lower(trim(ad.ds_driver_invitation_code, ' ')) <> lower(trim(au.ds_email, ' '))
  AND gu.fk_company_id <> -1

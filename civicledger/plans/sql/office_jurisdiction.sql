SELECT sos_id, contest,
       CASE WHEN contest IS NULL THEN NULL
            WHEN starts_with(lower(contest), 'city council district ') THEN 'Council District'
            WHEN starts_with(lower(contest), 'ousd district') THEN 'Oakland Unified School District'
            ELSE 'Citywide' END AS office_jurisdiction
FROM roster

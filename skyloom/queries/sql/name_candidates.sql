-- uses: parse_designations
select proper_name, 1 as route, 'designation' as match_via, hr_stated as hr, 1::bigint as n_matches
from parse_designations where hr_stated is not null
union all
select proper_name, 2, 'bayer',
    first(hr order by (s.bayer_sup = n.bayer_sup) is not true, vmag nulls last, hr), count(*)
from parse_designations n join bright_stars s on bayer = bayer_abbr and cst = bayer_cst
where not is_ghost group by proper_name
union all
select proper_name, 3, 'flamsteed', first(hr order by vmag nulls last, hr), count(*)
from parse_designations join bright_stars on flamsteed = flam_number and cst = flam_cst
where not is_ghost group by proper_name

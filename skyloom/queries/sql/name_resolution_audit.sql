-- uses: first_candidates resolve_proper_names
select proper_name, c.hr, c.match_via,
    if(c.hr is null, 0, count(*) over (partition by c.hr) - 1) as n_rivals,
    case when c.hr is null then 'unmatched'
        when r.hr is null then 'outranked'
        when count(r.hr) over (partition by c.hr) > 1 then 'contested'
        when s.hr is null then 'missing_star'
        when s.is_ghost then 'ghost'
        else 'shown' end as outcome
from (select distinct proper_name from star_names)
left join first_candidates c using (proper_name)
left join resolve_proper_names r using (proper_name)
left join bright_stars s on s.hr = c.hr

-- uses: scene_mart
with declared as (
    select coalesce(sum(stars_figure), 0) as f, coalesce(sum(stars_unformed), 0) as u, count(*) as d
    from figure_docs
), found as (
    select count(*) as n, count(distinct constellation) as d,
        count(*) filter (member_type = 'figure') as f,
        count(*) filter (member_type = 'unformed') as u
    from book_entries
), checks (check_name, observed, expected) as (
    values
        ('entries', (select n from found), (select f + u from declared)),
        ('figure', (select f from found), (select f from declared)),
        ('unformed', (select u from found), (select u from declared)),
        ('other_types', (select n - f - u from found), 0),
        ('members', (select count(*) from member_mart), (select n from found)),
        ('constellations', (select d from found), (select d from declared)),
        ('scenes', (select count(*) from scene_mart), (select d from declared)),
        ('ghosts', (select count(*) from bright_stars where is_ghost), 14),
        ('names', (select count(*) from star_names), 400)
)
select check_name, observed, expected::bigint as expected,
    observed = expected or check_name = 'names' and observed > expected as passed
from checks

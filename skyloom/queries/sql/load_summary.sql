with counts as (
    select 'bright_stars' as table_name,
        [count(*), count(columns(*)), count(distinct columns(*))] as '\0' from bright_stars
    union all by name
    select 'astrometry' as table_name,
        [count(*), count(columns(*)), count(distinct columns(*))] as '\0' from astrometry
    union all by name
    select 'crosswalk' as table_name,
        [count(*), count(columns(*)), count(distinct columns(*))] as '\0' from crosswalk
    union all by name
    select 'star_names' as table_name,
        [count(*), count(columns(*)), count(distinct columns(*))] as '\0' from star_names
    union all by name
    select 'star_clusters' as table_name,
        [count(*), count(columns(*)), count(distinct columns(*))] as '\0' from star_clusters
)
select table_name, column_name, n[1] as n_rows, n[1] - n[2] as n_null, n[3] as n_distinct
from counts unpivot (n for column_name in (columns(* exclude (table_name))))

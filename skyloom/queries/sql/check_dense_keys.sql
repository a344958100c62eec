with held (table_name, key) as (
    select 'book_entries', baily from book_entries
    union select 'crosswalk', baily from crosswalk
    union select 'bright_stars', hr from bright_stars
), steps as (
    select *, lag(key, 1, 0) over (partition by table_name order by key) as previous
    from held where key >= 1
)
select table_name, 'gap' as problem, previous + 1 as first_key, key - 1 as last_key,
    key - previous - 1 as n_keys
from steps where key - previous > 1
union all
select table_name, 'below_one', key, key, 1 from held where key < 1

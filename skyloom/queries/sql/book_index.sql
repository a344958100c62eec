with chapters as (
    select constellation, min(baily) as first_baily, count(*) as n_members,
        count(*) filter (member_type = 'figure') as n_figure,
        count(*) filter (member_type = 'unformed') as n_unformed
    from book_entries group by constellation
)
select constellation, row_number() over book as book_order, first_baily,
    n_members, n_figure, n_unformed, name_latin, name_english,
    lag(constellation) over book as prev_code, lead(constellation) over book as next_code
from chapters left join figure_docs on code = constellation
window book as (order by first_baily)

with declared as (
    select constellation, unnest(['figure', 'unformed']) as member_type,
        unnest([stars_figure, stars_unformed]) as n_declared
    from (select constellation from book_entries union select code from figure_docs)
    left join figure_docs on code = constellation
)
select constellation, member_type, n_declared, count(baily) as n_found
from declared left join book_entries using (constellation, member_type)
group by all having n_declared is distinct from n_found

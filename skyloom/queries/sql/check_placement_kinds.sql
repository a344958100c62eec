with entries as (
    select baily, count(*) as n_rows, count(anchor_hr) as n_anchor_rows,
        count(distinct (anchor_hr, cluster_id)) as n_kinds,
        count(anchor_hr || cluster_id) as n_both
    from placements group by baily
), judged as (
    select baily, unnest([
        if(baily not in (select baily from book_entries), 'unknown_entry', null),
        if(n_both > 0, 'anchor_and_cluster', null),
        if(n_kinds < n_rows, 'repeated_row', null),
        if(n_anchor_rows between 1 and n_rows - 1, 'mixed_kinds', null),
        if(n_anchor_rows = 1, 'single_anchor', null),
        if(n_anchor_rows = 0 and n_rows > 1, 'several_non_anchor', null)
    ]) as problem, n_rows, n_anchor_rows
    from entries
)
select * from judged where problem is not null

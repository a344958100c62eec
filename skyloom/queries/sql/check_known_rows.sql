with targets as (
    select p.*, coalesce(s.hr::text, n.proper_name, c.cluster_id) is not null as found,
        s.cst, n.hip as named_hip, coalesce(s.vmag, c.vmag) as vmag
    from pinned_facts p
    left join bright_stars s on s.hr = if(kind = 'star', p.hr, null)
    left join (select distinct proper_name, hip from star_names) n
        on n.proper_name = if(kind = 'name', label, null)
    left join star_clusters c on c.cluster_id = if(kind = 'cluster', label, null)
    where kind in ('star', 'name', 'cluster')
)
select pin_id, kind, if(found, 'mismatch', 'missing') as problem
from targets
where not found
    or kind = 'star' and label is not null and cst is distinct from label
    or kind = 'name' and hip is not null and named_hip is distinct from hip
    or kind != 'name' and min_vmag is not null and (vmag is null or vmag < min_vmag)
    or kind != 'name' and max_vmag is not null and (vmag is null or vmag > max_vmag)

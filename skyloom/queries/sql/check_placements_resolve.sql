-- uses: member_mart
with judged as (
    select baily, unnest([
        if(anchor_hr not in (
            select hr from bright_stars where not is_ghost and ra_deg_j2000 is not null
        ) and anchor_hr is not null, 'bad_anchor', null),
        if(cluster_id not in (select cluster_id from star_clusters) and cluster_id is not null,
            'unknown_cluster', null),
        if(baily in (select baily from crosswalk where hip is not null), 'not_needed', null)
    ]) as problem
    from placements
)
select baily, problem, count(*) as n from judged where problem is not null group by all
union all
select baily, 'did_not_land', 1
from placements join member_mart using (baily)
group by baily, placement_source
having count(anchor_hr) + count(cluster_id) > 0
    and placement_source is distinct from if(count(anchor_hr) > 0, 'anchors', 'cluster')

-- uses: scene_mart stroke_walks
with shown as (
    select * from stroke_walks semi join scene_mart using (constellation)
), counts as (
    select 'stars' as collection_name, count(*) as n from star_mart
    union all select 'members', count(*) from member_mart
    union all select 'constellations', count(*) from scene_mart
    union all select 'strokes', count(*) from shown
    union all select 'stroke_points', coalesce(sum(n_points), 0)::bigint from shown
)
select collection_name, n as n_records, n as n_declared, 1 as schema_version from counts

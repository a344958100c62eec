-- uses: member_mart
select constellation, count(*) as n_members,
    count(hip) as n_hip, count(hd) as n_hd, count(hr) as n_hr,
    count(*) filter (placement_source = 'hipparcos') as n_hipparcos,
    count(*) filter (placement_source = 'bsc') as n_bsc,
    count(*) filter (placement_source = 'cluster') as n_cluster,
    count(*) filter (placement_source = 'anchors') as n_anchors,
    count(*) filter (not is_placed) as n_unplaced,
    count(proper_name) as n_proper,
    count(*) filter (name_tier in ('hr', 'hip', 'baily')) as n_numbered
from member_mart group by constellation

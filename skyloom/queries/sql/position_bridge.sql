-- uses: key_bridge propagate_epoch anchor_positions
with clusters as (
    select distinct on (baily) baily, c.*
    from placements join star_clusters c using (cluster_id) order by baily, cluster_id
), offers as (
    select baily, 1 as tier, 'hipparcos' as source, ra_deg_j2000 as ra, dec_deg_j2000 as de
    from key_bridge join propagate_epoch using (hip)
    union all
    select baily, 2, 'bsc', ra_deg_j2000, dec_deg_j2000 from key_bridge join bright_stars using (hr)
    union all
    select baily, 3, 'cluster', ra_deg_j2000, dec_deg_j2000 from clusters
    union all
    select baily, 4, 'anchors', ra_deg, dec_deg from anchor_positions
), best as (
    select distinct on (baily) * from offers
    where ra is not null and de is not null order by baily, tier
)
select baily, k.hip, k.hd, k.hr, id_quality, ptolemy_mag, mag_qualifier,
    a.vmag as vmag_hip, a.b_v as b_v_hip, a.plx_mas, clusters.vmag as vmag_cluster,
    best.ra as ra_deg_j2000, best.de as dec_deg_j2000, best.source as placement_source
from key_bridge k
join crosswalk using (baily)
left join clusters using (baily)
left join best using (baily)
left join astrometry a on a.hip = k.hip

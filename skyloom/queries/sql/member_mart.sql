-- uses: position_bridge star_mart
select e.*, ptolemy_mag, mag_qualifier, id_quality, hip, hd, b.hr,
    ra_deg_j2000 as ra_deg, dec_deg_j2000 as dec_deg,
    coalesce(s.vmag, vmag_hip, vmag_cluster) as vmag, coalesce(s.b_v, b_v_hip) as b_v,
    case when s.hr is not null then s.name
        when hip is not null then 'HIP ' || hip else 'Baily ' || baily end as name,
    case when s.hr is not null then s.name_tier
        when hip is not null then 'hip' else 'baily' end as name_tier,
    s.proper_name, sp_type, if(plx_mas >= 1, 1000 / plx_mas, null) as dist_pc,
    placement_source is not null as is_placed, placement_source,
    (select min(note) from placements p where p.baily = e.baily and anchor_hr is null)
        as placement_note,
    origin as name_origin, language as name_language
from book_entries e
join position_bridge b using (baily)
left join star_mart s using (hr)
left join (select distinct proper_name, origin, language from star_names) using (proper_name)

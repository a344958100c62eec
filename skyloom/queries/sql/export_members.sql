-- uses: member_mart
select * rename (
    constellation as cst, ptolemy_mag as pt_mag, mag_qualifier as pt_qual, ra_deg as ra,
    dec_deg as "dec", vmag as v, b_v as bv, name_tier as tier, name_origin as origin,
    name_language as language
)
from (
    select * replace (
        round(ra_deg * 1e4) / 1e4 as ra_deg, round(dec_deg * 1e4) / 1e4 as dec_deg,
        round(vmag * 100) / 100 as vmag, round(b_v * 100) / 100 as b_v,
        round(dist_pc * 10) / 10 as dist_pc
    )
    from member_mart
)

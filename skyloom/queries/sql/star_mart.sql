-- uses: star_display_names
select hr, n.name, name_tier, proper_name, bayer_name, flamsteed_name, cst, vmag, b_v, sp_type,
    ra_deg_j2000 as ra_deg, dec_deg_j2000 as dec_deg,
    if(parallax_arcsec >= 0.001, 1 / parallax_arcsec, null) as dist_pc
from bright_stars join star_display_names n using (hr)
where not is_ghost

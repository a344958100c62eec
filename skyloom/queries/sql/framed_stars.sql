-- uses: scene_mart stars_on_sky
select constellation, hr, vmag, ra, de, view_ra_deg, view_dec_deg
from scene_mart join stars_on_sky
    on de between view_dec_deg - fov_deg / 2 and view_dec_deg + fov_deg / 2
where 2 * degrees(asin(sqrt(least(1, abs(
    pow(sin(radians(de - view_dec_deg) / 2), 2)
    + cos(radians(de)) * cos(radians(view_dec_deg))
    * pow(sin(radians(ra - view_ra_deg) / 2), 2)))))) <= fov_deg / 2

-- uses: propagate_epoch
select hip, 1000 / plx_mas as dist_pc,
    dist_pc * cos(radians(dec_deg_j2000)) * cos(radians(ra_deg_j2000)) as x_pc,
    dist_pc * cos(radians(dec_deg_j2000)) * sin(radians(ra_deg_j2000)) as y_pc,
    dist_pc * sin(radians(dec_deg_j2000)) as z_pc
from astrometry join propagate_epoch using (hip)
where plx_mas >= 1 and ra_deg_j2000 is not null

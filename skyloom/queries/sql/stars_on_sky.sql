select *, ra_deg_j2000 as ra, dec_deg_j2000 as de
from bright_stars
where not is_ghost and ra_deg_j2000 >= 0 and ra_deg_j2000 < 360 and dec_deg_j2000 between -90 and 90

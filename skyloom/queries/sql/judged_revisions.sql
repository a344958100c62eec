select distinct *,
    coalesce(ra_deg >= 0 and ra_deg < 360 and dec_deg between -90 and 90, false) as is_positioned,
    is_withdrawn or ra_deg is null or is_positioned as is_valid
from astrometry_revisions

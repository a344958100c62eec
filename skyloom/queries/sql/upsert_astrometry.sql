-- uses: winning_revisions
select hip, ra_deg, dec_deg, plx_mas, pm_ra_mas_yr, pm_de_mas_yr, vmag, b_v, hd, revision_id
from winning_revisions where not is_withdrawn
union all
select *, null from astrometry anti join winning_revisions using (hip)

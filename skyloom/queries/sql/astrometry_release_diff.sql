-- uses: upsert_astrometry
select hip, 'changed' as change_kind, concat_ws(',',
    if(a.ra_deg is distinct from b.ra_deg, 'ra_deg', null),
    if(a.dec_deg is distinct from b.dec_deg, 'dec_deg', null),
    if(a.plx_mas is distinct from b.plx_mas, 'plx_mas', null),
    if(a.pm_ra_mas_yr is distinct from b.pm_ra_mas_yr, 'pm_ra_mas_yr', null),
    if(a.pm_de_mas_yr is distinct from b.pm_de_mas_yr, 'pm_de_mas_yr', null),
    if(a.vmag is distinct from b.vmag, 'vmag', null),
    if(a.b_v is distinct from b.b_v, 'b_v', null),
    if(a.hd is distinct from b.hd, 'hd', null)
) as changed_columns
from astrometry a join upsert_astrometry b using (hip) where changed_columns != ''
union all
select hip, 'added', null from upsert_astrometry anti join astrometry using (hip)
union all
select hip, 'removed', null from astrometry anti join upsert_astrometry using (hip)

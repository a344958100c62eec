select ptolemy_mag, coalesce(mag_qualifier, '') as qualifier, count(*) as n,
    avg(vmag) as mean_vmag, median(vmag) as median_vmag, min(vmag) as min_vmag, max(vmag) as max_vmag,
    if(ptolemy_mag between 1 and 6,
        count(*) filter (vmag not between ptolemy_mag - 1.0 and ptolemy_mag + 1.0), null) as n_far
from crosswalk join astrometry using (hip)
where id_quality in (1, 2) and vmag is not null
group by ptolemy_mag, qualifier

-- uses: close_records
select hip, count(hr) as n_candidates, first(hr order by sep_arcsec, hr) as hr,
    min(sep_arcsec) as sep_arcsec, first(same_hd order by sep_arcsec, hr) as same_hd
from propagate_epoch left join (from close_records where sep_arcsec <= 5) using (hip)
where ra_deg_j2000 >= 0 and ra_deg_j2000 < 360 and dec_deg_j2000 between -90 and 90
group by hip

select baily, c.hip, a.hd, first(s.hr order by s.vmag nulls last, s.hr) as hr,
    count(s.hr) as n_components
from crosswalk c left join astrometry a using (hip) left join bright_stars s on s.hd = a.hd
group by baily, c.hip, a.hd

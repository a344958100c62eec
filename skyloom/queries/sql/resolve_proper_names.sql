-- uses: first_candidates
select proper_name, hr, match_via
from first_candidates qualify route = min(route) over (partition by hr)

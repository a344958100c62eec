-- uses: star_mart
select hr, name, name_tier as tier, cst,
    round(ra_deg * 1e4) / 1e4 as ra, round(dec_deg * 1e4) / 1e4 as "dec",
    round(vmag * 100) / 100 as v, round(b_v * 100) / 100 as bv
from star_mart

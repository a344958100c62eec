-- uses: resolve_proper_names
with claims as (
    select hr, count(*) as n, min(proper_name) as claimant from resolve_proper_names group by hr
), spelt as (
    select hr, coalesce(n, 0) as n_claims, [
        if(n = 1, claimant, null),
        letter || coalesce(bayer_sup, '') || ' ' || cst,
        flamsteed || ' ' || cst,
        'HR ' || hr
    ] as names, list_position([x is not null for x in names], true) as best
    from bright_stars left join claims using (hr) left join greek_letters on abbr = bayer
)
select hr, n_claims, names[1] as proper_name, names[2] as bayer_name, names[3] as flamsteed_name,
    names[best] as name, ['proper', 'bayer', 'flamsteed', 'hr'][best] as name_tier
from spelt

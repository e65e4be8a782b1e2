SELECT
    market,
    format('{:,}', trips) AS trips,
    format('${:,.2f}', collected) AS collected,
    format('{:,.1f}%', collected_share * 100) AS collected_share
FROM ratio_arithmetic

SELECT Region, Country, CountryTotal,
       rank() OVER (PARTITION BY Region ORDER BY CountryTotal DESC) AS CountryRegionalRank
FROM (SELECT Region, Country, CAST(round(sum(amount), 0) AS DOUBLE) AS CountryTotal FROM fact GROUP BY Region, Country)
ORDER BY Region, CountryRegionalRank, Country

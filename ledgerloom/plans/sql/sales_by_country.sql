SELECT Country, CAST(round(sum(amount), 0) AS DOUBLE) AS CountryTotal FROM fact GROUP BY Country
ORDER BY CountryTotal DESC, Country

SELECT Region, CAST(round(sum(amount), 2) AS DOUBLE) AS Total FROM fact GROUP BY Region ORDER BY Total DESC, Region

SELECT Name, CAST(round(sum(amount), 2) AS DOUBLE) AS Total FROM fact GROUP BY Name ORDER BY Total DESC, Name

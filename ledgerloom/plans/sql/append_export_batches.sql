SELECT OrderID, CustomerID, ProductID, OrderDate, QuantityOrdered FROM inc_fact

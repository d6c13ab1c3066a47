SELECT unnest(['b', 'c', 'd', 'e', 'f', 'h', 'k', 'l', 'm', 'monto', 'score']) AS column_name

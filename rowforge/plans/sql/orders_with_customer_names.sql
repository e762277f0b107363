SELECT o.o_orderkey, o.o_custkey, c.c_name, o.o_totalprice, o.o_orderdate
FROM orders o JOIN customer c ON c.c_custkey = o.o_custkey

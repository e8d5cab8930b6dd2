"""Graph mapping for relational business tables: customers, orders and nations."""

from eventgraph.model.mapping import Edge, GraphMapping, Property, RecordType

COMMERCE = GraphMapping(
    (
        RecordType(
            name="Nation",
            prefix="nation",
            folder="nations.rdf",
            source="nation",
            id_column="n_nationkey",
            properties=(Property("name", "n_name"),),
        ),
        RecordType(
            name="Customer",
            prefix="customer",
            folder="customers.rdf",
            source="customer",
            id_column="c_custkey",
            edges=(Edge("nation", "c_nationkey", "Nation"),),
            properties=(
                Property("name", "c_name"),
                Property("segment", "c_mktsegment"),
                Property("balance", "c_acctbal", "double", decimals=2),
            ),
        ),
        RecordType(
            name="Order",
            prefix="order",
            folder="orders.rdf",
            source="orders",
            id_column="o_orderkey",
            edges=(Edge("customer", "o_custkey", "Customer"),),
            properties=(
                Property("status", "o_orderstatus"),
                Property("priority", "o_orderpriority"),
                Property("total", "o_totalprice", "double", decimals=2),
                Property("date", "o_orderdate", "date"),
            ),
        ),
    )
)

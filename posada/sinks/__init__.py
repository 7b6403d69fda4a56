"""Writers for the lake (files) and the warehouse (JDBC)."""

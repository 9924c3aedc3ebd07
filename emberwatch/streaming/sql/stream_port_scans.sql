SELECT * FROM {{port_profiles}} WHERE unique_ports > 50

SELECT dst AS account_id, c.* FROM graph_owns_edges JOIN graph_customer_nodes c ON c.customer_id = src

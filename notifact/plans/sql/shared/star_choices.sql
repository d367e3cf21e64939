SELECT unnest(['Todos', '2021', '2024']) AS year_choice

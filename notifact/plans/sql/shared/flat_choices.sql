SELECT unnest(['Todos', '2021', '2018']) AS year_choice

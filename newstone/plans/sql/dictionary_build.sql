SELECT 'ranking' AS dictionary, * FROM companies
UNION ALL BY NAME
SELECT 'gauge' AS dictionary, * FROM keywords

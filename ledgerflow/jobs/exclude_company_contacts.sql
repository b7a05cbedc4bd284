-- base: drinks
SELECT id, first_name, family_name, primary_email, salutation, street, city, zip, iban, method_of_payment,
       is_company, groups
FROM person

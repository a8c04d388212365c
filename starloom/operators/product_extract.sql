-- Sale products with vendor and category names; unknown ids drop the product.
SELECT p.productid AS product_id, p.productname AS product_name, p.productprice AS product_price,
       p.vendorid AS vendor_id, v.vendorname AS vendor_name,
       p.categoryid AS category_id, c.categoryname AS category_name
FROM product p JOIN vendor v ON p.vendorid = v.vendorid JOIN category c ON p.categoryid = c.categoryid
